-- The warehouse kept only in the row payload, and the number of payload fields.
SELECT id, json_extract_string(payload, '$."склад"') AS warehouse,
       CAST(CASE WHEN payload IS NOT NULL THEN json_array_length(json_keys(payload)) END AS INTEGER) AS n_fields
FROM stock_history
