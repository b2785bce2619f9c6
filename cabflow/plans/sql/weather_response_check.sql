WITH @@weather@@
SELECT response_id, city, reason IS NULL AS valid, reason, n_hours FROM checked
