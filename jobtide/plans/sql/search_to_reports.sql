-- uses: stats(loaded)
SELECT * FROM stats_loaded WHERE rank <= 50
