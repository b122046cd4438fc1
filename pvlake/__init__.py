"""pvlake: solar-plant telemetry analytics on Spark (star schema, metrics, reports, streams)."""
