"""Staging: rename, type and clean the raw extracts, keeping every row.

The source systems encode missing values as sentinels (weight 0, the 1970
epoch). Staging turns them into NULL in the columns where the data model says
so; coils with missing values are never dropped, the quality checks report
them instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollmill.functions.columns import (
    compact_timestamp,
    epoch_to_null,
    measure,
    tristate_flag,
    zero_to_null,
)

SHIFT_COLUMNS = [
    "shift_id",
    "shift_start_timestamp_utc",
    "shift_end_timestamp_utc",
    "shift_no",
    "group_name",
    "shift_start_timestamp_local",
    "shift_end_timestamp_local",
]


def stg_conversion(r_cnvact: DataFrame) -> DataFrame:
    """One typed row per raw conversion record, in the raw column order."""
    c = F.col
    return r_cnvact.select(
        c("c_piecename").alias("piecename"),
        compact_timestamp("c_historykeytm").alias("timestamp_local"),
        c("gt_historykeytm").alias("timestamp_utc"),
        c("c_coilid").alias("coil_id"),
        c("c_palletno").alias("pallet_no"),
        c("i_dcno").alias("dc_no"),
        measure("f_fmdelthktarg").alias("fm_del_thickness_target"),
        measure("f_fmdelwidtarg").alias("fm_del_width_target"),
        measure("f_fmdelthkave").alias("fm_del_thickness_average"),
        measure("f_fmdelwidave").alias("fm_del_width_average"),
        measure("f_coildiainner").alias("coil_diameter_inner"),
        measure("f_coildiaouter").alias("coil_diameter_outer"),
        tristate_flag("b_weightopeflag").alias("weight_operation_flag"),
        c("gt_weighttm").alias("weight_measured_timestamp"),
        zero_to_null("f_coilcalwt").alias("coil_weight_calculated"),
        zero_to_null("f_coilactwt").alias("coil_weight_actual"),
        c("i_routingcode").alias("routing_code"),
        c("c_coilshape").alias("coil_shape"),
        c("c_coilshapereason").alias("coil_shape_reason"),
        c("c_stripsurface").alias("strip_surface"),
        c("c_stripsurfacereason").alias("strip_surface_reason"),
        epoch_to_null("gt_ejecttm").alias("eject_timestamp_utc"),
        tristate_flag("b_isrejected").alias("is_rejected"),
        c("c_rejectarea").alias("reject_area"),
        c("c_rejectreasoncode").alias("reject_reason_code"),
        c("c_rejectreason").alias("reject_reason"),
        c("gt_rejecttm").alias("reject_timestamp_utc"),
        tristate_flag("b_inspectcomp").alias("is_inspected"),
        tristate_flag("b_holdmove").alias("is_hold_move"),
        tristate_flag("b_insprequest").alias("is_inspect_requested"),
        c("i_strapnumber").alias("strap_number"),
    )


def stg_tracking(r_trkact: DataFrame) -> DataFrame:
    """Coil id, furnace extraction and down-coiler-off time.

    Only the down-coiler-off epoch is cleared; an epoch furnace time is kept,
    as the data model does.
    """
    return r_trkact.select(
        F.col("c_coilid").alias("coil_id"),
        F.col("gt_fceextracttm").alias("fce_extract_timestamp_utc"),
        epoch_to_null("gt_dczdotm").alias("dc_z_off_timestamp_utc"),
    )


def stg_pdi(r_pdi: DataFrame) -> DataFrame:
    """One typed row per raw production plan record, in the raw column order.

    Superseded and faulty records stay, marked by their expiry and error flag.
    """
    c = F.col
    return r_pdi.select(
        c("c_piecename").alias("piecename"),
        compact_timestamp("c_historykeytm").alias("timestamp_local"),
        c("gt_historykeytm").alias("timestamp_utc"),
        c("c_slabid").alias("slab_id"),
        c("c_coilid").alias("coil_id"),
        tristate_flag("b_iserrordata").alias("is_error_data"),
        epoch_to_null("gt_expiretm").alias("expire_timestamp_utc"),
        c("i_ghostcoilmode").alias("ghost_coil_mode"),
        tristate_flag("b_mdllrnskip").alias("mdllrn_skip"),
        c("c_gradename").alias("grade_name"),
        measure("f_slabthkcold").alias("slab_thickness_cold"),
        measure("f_slablencold").alias("slab_length_cold"),
        measure("f_slabwidcold").alias("slab_width_cold"),
        zero_to_null("f_slabwt").alias("slab_weight"),
        c("i_slabidctr").alias("slab_id_ctr"),
        measure("f_rmdelthktarg").alias("rm_del_thickness_target"),
        measure("f_rmdeltemptarg").alias("rm_del_temperature_target"),
        measure("f_rmdeltemptolpos").alias("rm_del_temperature_target_tolerance_positive"),
        measure("f_rmdeltemptolneg").alias("rm_del_temperature_target_tolerance_negative"),
        measure("f_rmdelthkcold").alias("rm_del_thickness_cold"),
        measure("f_rmdelwidcold").alias("rm_del_width_cold"),
        measure("f_fmenttemptarg").alias("fm_ent_temperature_target"),
        measure("f_rsucalcxfrthick").alias("rsucalcxfrthick"),
        tristate_flag("b_isrecharged").alias("is_recharged_flag"),
        measure("f_fmdelthktarg").alias("fm_del_thickness_target"),
        measure("f_fmdelthktargorg").alias("fm_del_thickness_target_original"),
        measure("f_fmdelthknom").alias("fm_del_thickness_nominal"),
        measure("f_fmdelwidtarg").alias("fm_del_width_target"),
        measure("f_fmdelwidtargorg").alias("fm_del_width_target_original"),
        measure("f_fmdelwidnom").alias("fm_del_width_nominal"),
        c("c_producttype").alias("product_type"),
        c("i_dividecuts").alias("number_of_devide_cuts"),
        tristate_flag("b_isdivided").alias("is_divided"),
        c("i_routingcode").alias("routing_code"),
        measure("f_slabthkcoldorg").alias("slab_thickness_cold_original"),
        measure("f_slablencoldorg").alias("slab_length_cold_original"),
        measure("f_slabwidcoldorg").alias("slab_width_cold_original"),
        zero_to_null("f_slabwtorg").alias("slab_weight_original"),
        c("i_sequenceno").alias("sequence_no"),
        c("c_plannedcoilid").alias("planned_coil_id"),
        c("c_plannedslabid").alias("planned_slab_id"),
    )


def stage_shift_rows(r_shift: DataFrame) -> DataFrame:
    """Typed shift rows of any extracts, keeping the extract time."""
    c = F.col
    return r_shift.select(
        c("c_shiftcode").alias("shift_id"),
        c("gt_starttime").alias("shift_start_timestamp_utc"),
        c("gt_endtime").alias("shift_end_timestamp_utc"),
        c("i_shiftno").alias("shift_no"),
        c("c_groupname").alias("group_name"),
        compact_timestamp("c_locstarttime").alias("shift_start_timestamp_local"),
        compact_timestamp("c_locendtime").alias("shift_end_timestamp_local"),
        c("gt_extracttm"),
    )


def latest_extract(r_shift: DataFrame) -> DataFrame:
    """Raw shift rows of the newest extract (the live calendar)."""
    newest = r_shift.agg(F.max("gt_extracttm").alias("_newest"))
    return r_shift.join(
        F.broadcast(newest), F.col("gt_extracttm") == F.col("_newest")
    ).drop("_newest")


def stg_shift(r_shift: DataFrame) -> DataFrame:
    """The live shift calendar: the newest extract, typed, exact repeats once."""
    return stage_shift_rows(latest_extract(r_shift)).select(*SHIFT_COLUMNS).distinct()
