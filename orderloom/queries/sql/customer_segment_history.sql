-- uses: segment_history
SELECT * FROM segment_history
