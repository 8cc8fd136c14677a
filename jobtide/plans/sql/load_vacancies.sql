-- uses: flat(loaded)
SELECT * FROM flat_loaded
