-- uses: judged_texts
SELECT position AS seq, status AS reason, body
FROM judged_texts
WHERE origin = 'detail' AND status IN ('corrupt', 'no_id')
