-- uses: flat(merged)
SELECT * FROM flat_merged
