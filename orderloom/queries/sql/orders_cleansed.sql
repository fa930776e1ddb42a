-- uses: cleansed
SELECT * FROM cleansed
