-- Numbers of objects with no plan still valid at :as_of (the plan's start is ignored).
SELECT o.object_number
FROM objects o
LEFT ANTI JOIN plans p
  ON o.object_id = p.object_id
 AND (p.valid_to IS NULL OR p.valid_to >= CAST(:as_of AS TIMESTAMP_NTZ))
