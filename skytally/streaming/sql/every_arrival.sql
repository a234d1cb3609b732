-- All logged reports under keys of their own, so that replaced ones are located too.
SELECT * REPLACE (ingest_seq AS last_contact) FROM state_reports
