-- uses: mentioned
SELECT id, position, skill AS keyword FROM mentioned
