SELECT longitude, latitude, -125::DOUBLE AS west, -66.9::DOUBLE AS east, 24.5::DOUBLE AS south, 49::DOUBLE AS north
FROM state_upsert SEMI JOIN bbox_filter USING (ingest_seq) WHERE geo_altitude > 10000
