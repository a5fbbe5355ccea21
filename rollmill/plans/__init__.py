"""The mill's jobs: staging, coil facts and aggregates, reports, sensor rollups."""
