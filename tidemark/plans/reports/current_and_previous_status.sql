-- Every object's latest open and latest closed status, picked as maxima in one pass over the history.
SELECT object_number, picked.open.status_text AS current_status, picked.closed.status_text AS previous_status
FROM objects
LEFT JOIN (
    SELECT object_id,
           max(struct(valid_from, status_id, status_text)) FILTER (WHERE valid_to IS NULL) AS open,
           max(struct(valid_to, status_id, status_text)) FILTER (WHERE valid_to IS NOT NULL) AS closed
    FROM status_history JOIN status_codes USING (status_code)
    GROUP BY object_id
) AS picked USING (object_id)
