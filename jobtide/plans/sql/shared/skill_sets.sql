-- uses: mentioned
SELECT DISTINCT id, skill FROM mentioned
