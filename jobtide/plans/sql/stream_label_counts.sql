-- uses: stats(last_updates)
SELECT stat, keyword, count::BIGINT AS count FROM stats_last_updates WHERE stat <> 'skillWordCount'
