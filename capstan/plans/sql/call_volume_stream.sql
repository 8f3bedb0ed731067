-- Daily verification call counts once every exported row has been read.
SELECT call_date, COUNT(DISTINCT call_id) AS calls
    FROM skill_calls
    WHERE skill = 'Verification Active Answer' AND call_date <= DATE '2024-06-14'
    GROUP BY call_date
