-- uses: stats(last_details)
SELECT rank, keyword, count FROM stats_last_details WHERE stat = 'skillWordCount' AND rank <= 50
