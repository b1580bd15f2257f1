-- Phone reduced to its last ten digits, e-mail trimmed and lower-cased.
WITH d AS (SELECT lead_id, regexp_replace(phone_normalized, '[^0-9]', '', 'g') AS digits,
                  lower(trim(email)) AS e FROM leads)
SELECT lead_id, CASE WHEN length(digits) >= 10 THEN right(digits, 10) END AS phone_digits,
       CASE WHEN e <> '' THEN e END AS email_norm
FROM d
