-- Inactive (code 2) status periods not yet expired at :as_of, with the object's number.
SELECT o.object_number, h.valid_from, h.valid_to
FROM status_history h
JOIN objects o ON h.object_id = o.object_id
WHERE h.status_code = 2
  AND (h.valid_to IS NULL OR h.valid_to >= CAST(:as_of AS TIMESTAMP_NTZ))
