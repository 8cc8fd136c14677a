-- uses: flat(last_details)
SELECT * FROM flat_last_details
