-- uses: flat(details)
SELECT seq, * EXCLUDE (seq) FROM flat_details
