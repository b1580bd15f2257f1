-- One row per call id.
SELECT DISTINCT * FROM calls
