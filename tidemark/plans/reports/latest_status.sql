-- Each object's status rows that start at its latest start; rows tied on it all appear.
SELECT object_number, status_text, valid_from
FROM status_history
LEFT SEMI JOIN (
    SELECT object_id, max(valid_from) AS valid_from FROM status_history GROUP BY object_id
) AS newest USING (object_id, valid_from)
JOIN objects USING (object_id)
JOIN status_codes USING (status_code)
