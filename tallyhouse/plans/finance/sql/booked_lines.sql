-- uses: signed_lines
FROM signed_lines WHERE rldnr = '0L' AND bstat IS DISTINCT FROM 'V'
