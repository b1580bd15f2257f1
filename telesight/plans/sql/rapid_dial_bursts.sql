-- Calls with at least five calls by the same rep to the same lead in the trailing hour.
WITH uc AS (SELECT DISTINCT * FROM calls WHERE bd_id IS NOT NULL AND lead_id IS NOT NULL),
w AS (SELECT a.call_id, a.bd_id, a.lead_id, a.call_timestamp, count(*) AS window_calls
      FROM uc a JOIN uc b ON b.bd_id = a.bd_id AND b.lead_id = a.lead_id
       AND b.call_timestamp BETWEEN a.call_timestamp - INTERVAL 3600 SECOND AND a.call_timestamp
      GROUP BY 1, 2, 3, 4)
SELECT * FROM w WHERE window_calls >= 5
