-- One-row receivables view for 2026-06-11.
SELECT CAST(coalesce(sum(amount_due), 0) AS DOUBLE) AS total_fees_due,
       CAST(coalesce(sum(amount_collected), 0) AS DOUBLE) AS total_collected,
       CASE WHEN coalesce(sum(amount_due), 0) = 0 THEN 0
            ELSE floor(CAST(coalesce(sum(amount_collected), 0) AS DOUBLE) / CAST(sum(amount_due) AS DOUBLE) * 100 * 10 + 0.5) / 10 END AS collection_rate_pct,
       CAST(coalesce(sum(amount_due - amount_collected) FILTER (WHERE status = 'Overdue' AND DATE '2026-06-11' - due_date > 7), 0) AS DOUBLE) AS overdue_7days,
       CAST(coalesce(sum(amount_due - amount_collected) FILTER (WHERE status IN ('Overdue', 'Defaulted') AND DATE '2026-06-11' - due_date > 30), 0) AS DOUBLE) AS overdue_30days,
       CASE WHEN count(*) = 0 THEN 0 ELSE floor(count(*) FILTER (WHERE status = 'Defaulted') * 100.0 / count(*) * 10 + 0.5) / 10 END AS emi_default_rate_pct
FROM collections
