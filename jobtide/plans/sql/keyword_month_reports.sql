-- uses: stats(selected)
SELECT * FROM stats_selected WHERE rank <= 50
