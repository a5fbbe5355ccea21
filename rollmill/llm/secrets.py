"""Detection of credentials in documents, with linking of multipart credentials.

Strong patterns are reported wherever they match: assignments of a long value to a
secret's name, access identifiers and long hexadecimal strings. Weaker candidates
say little alone: short assigned values, bare 40-character keys, account names and
endpoints. They are parts of one credential only together, so an interval join
pairs each with the parts near it in the same text, and a weak candidate is reported
only if a complementary part starts within ``SCOPE`` characters: a secret next to an
identifier or an endpoint, or the reverse.

Matches are leftmost and do not overlap within a kind; positions are code points,
ends exclusive. A null or empty text has no spans. Repeated rows are scanned and
reported each. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollmill.llm.tables import read_table, text_or_empty, write_working_table

#: Characters between the starts of two parts of one credential.
SCOPE = 300
#: Least length of an assigned value that is a secret by itself.
LONG_VALUE = 12

VALUE = r"[A-Za-z0-9+/_.=-]+"
SECRET, IDENTIFIER, ENDPOINT = "secret", "identifier", "endpoint"
#: Kind: pattern and role. The order of the kinds breaks ties between equal starts.
PATTERNS = {
    "assign": (rf"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?({VALUE})""", SECRET),
    "access": (r"AKIA[A-Z0-9]{14,}", IDENTIFIER),
    "hex": (r"[0-9a-f]{16,}", None),
    "key": (r"(?<![A-Za-z0-9+/=])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])", SECRET),
    "account": (rf"""\b((?i:user(?:_?name)?|login|account|client_?id))["']?\x20*[:=]\x20*["']?({VALUE})""", IDENTIFIER),
    "endpoint": (r"""\b(?:https?://[^\s"'<>]+|[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?::[0-9]+)?)""", ENDPOINT),
}
STRONG = ["assign", "access", "hex"]
KINDS = [*PATTERNS, "short"]
REDACTED = "[SECRET]"


def _matches(kind: str) -> Column:
    """Per match of a kind: the characters skipped since the last one, its own, its final kind."""
    pattern, found = PATTERNS[kind][0], f"found_{kind}"

    def match(gap: Column, text: Column) -> Column:
        name = F.lit(kind)
        if kind == "assign":
            long = F.char_length(F.regexp_extract(text, pattern, 2)) >= LONG_VALUE
            name = F.when(long, kind).otherwise("short")
        return F.struct(
            F.lit(kind).alias("pattern"),
            F.char_length(gap).alias("skipped"),
            F.char_length(text).alias("size"),
            name.alias("kind"),
        )

    gaps = F.slice(F.split("text", pattern), F.lit(1), F.size(found))
    return F.when(F.size(found) > 0, F.zip_with(gaps, found, match))


def scan(documents: DataFrame) -> DataFrame:
    """Match every pattern against every text, once, and keep the matches in a table.

    Columns: ``row`` (a number for each row), ``doc_id``, ``text_hash`` and ``matches``.
    """
    found = documents.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        text_or_empty().alias("text"),
    ).select("*", *(F.regexp_extract_all("text", F.lit(p), F.lit(0)).alias(f"found_{k}") for k, (p, _) in PATTERNS.items()))
    matches = F.filter(F.array(*map(_matches, PATTERNS)), lambda x: x.isNotNull())
    return write_working_table(
        found.select("row", "doc_id", F.xxhash64("text").alias("text_hash"), F.flatten(matches).alias("matches")),
        "secret-matches",
    )


def locate(scanned: DataFrame) -> DataFrame:
    """One row per match: ``row``, ``kind``, ``role``, ``strong``, ``start`` and ``end``."""
    matches = scanned.select("row", F.posexplode("matches").alias("at", "match")).select("row", "at", "match.*")
    before = Window.partitionBy("row", "pattern").orderBy("at")
    end = F.sum(F.col("skipped") + F.col("size")).over(before)
    role = F.create_map(*(F.lit(x) for k, (_, role) in PATTERNS.items() if role for x in (k, role)))
    return matches.select(
        "row",
        "kind",
        role[F.col("pattern")].alias("role"),
        F.col("kind").isin(STRONG).alias("strong"),
        (end - F.col("size")).alias("start"),
        end.alias("end"),
    )


def link(parts: DataFrame, scope: int = SCOPE) -> DataFrame:
    """The strong matches, and the weak ones with a complementary part in their scope.

    An interval join: texts are cut into cells as long as the scope, so the parts near a
    candidate lie in its own cell or a neighbouring one. Matches of a kind don't overlap,
    which bounds how many parts a scope can hold.
    """
    cell = F.floor(F.col("start") / scope)
    weak = parts.filter(~F.col("strong")).withColumn("cell", F.explode(F.array(cell - 1, cell, cell + 1)))
    others = parts.filter("role IS NOT NULL").select(
        "row", cell.alias("cell"), F.col("start").alias("other_start"), F.col("role").alias("other_role")
    )
    near = F.abs(F.col("start") - F.col("other_start")) <= scope
    secret, other_secret = F.col("role") == SECRET, F.col("other_role") == SECRET
    linked = weak.join(others, ["row", "cell"]).filter(near & (secret != other_secret))
    return parts.filter("strong").unionByName(linked.select(parts.columns).distinct())


def find_secrets(documents: DataFrame) -> DataFrame:
    """One row per document: ``row``, ``doc_id``, ``text_hash`` and its ``spans``.

    A span has ``start``, ``order`` (the place of its kind in ``KINDS``), ``end`` and
    ``kind``; spans are sorted in this order.
    """
    scanned = scan(documents)
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    span = F.struct("start", order.alias("order"), "end", "kind")
    spans = link(locate(scanned)).groupBy("row").agg(F.array_sort(F.collect_list(span)).alias("spans"))
    none = F.array().cast(spans.schema["spans"].dataType)
    return scanned.drop("matches").join(spans, "row", "left").withColumn("spans", F.coalesce("spans", none))


def redact(documents: DataFrame) -> DataFrame:
    """``documents`` with each run of secret spans in ``text`` replaced by ``REDACTED``.

    All rows and columns stay; texts without secrets are unchanged.
    """
    # Rows with equal id and text have the same spans, so one of them stands for all.
    spans = (
        find_secrets(documents)
        .filter(F.size("spans") > 0)
        .select(F.xxhash64("doc_id", "text_hash").alias("key"), "text_hash", "spans")
        .dropDuplicates(["key", "text_hash"])
    )
    text = text_or_empty()
    keyed = documents.select(
        F.struct("*").alias("document"),
        F.xxhash64("doc_id", F.xxhash64(text)).alias("key"),
        F.xxhash64(text).alias("text_hash"),
    )
    found = keyed.join(spans, ["key", "text_hash"], "left")
    clean = F.when(F.col("spans").isNull(), F.col("document.text")).otherwise(_without(F.col("document.text"), F.col("spans")))
    return found.select(*(clean.alias(c) if c == "text" else F.col("document")[c].alias(c) for c in documents.columns))


def _without(text: Column, spans: Column) -> Column:
    """The text between the spans, joined by the mark; overlapping spans count as one."""
    first = F.struct(F.lit(0).cast("long").alias("end"), F.lit("").alias("done"))

    def step(state: Column, span: Column) -> Column:
        between = F.substring(text, state["end"].cast("int") + 1, (span["start"] - state["end"]).cast("int"))
        joined = (span["start"] < state["end"]) | ((span["start"] == state["end"]) & (span["start"] > 0))
        return F.struct(
            F.greatest(state["end"], span["end"]).alias("end"),
            F.when(joined, state["done"]).otherwise(F.concat(state["done"], between, F.lit(REDACTED))).alias("done"),
        )

    def finish(state: Column) -> Column:
        return F.concat(state["done"], F.substring(text, state["end"].cast("int") + 1, F.char_length(text)))

    return F.aggregate(spans, first, step, finish)


def document_secrets(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per document the number of secrets of each strong kind and the place of every span."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    strong = F.filter("spans", lambda s: s["kind"].isin(STRONG))
    return find_secrets(read_table(spark, input_dir, "documents")).select(
        "doc_id",
        *map(count, STRONG),
        F.sha2(listed(strong), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
