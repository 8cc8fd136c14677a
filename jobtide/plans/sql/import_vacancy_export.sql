-- uses: flat(imported)
SELECT * FROM flat_imported
