-- uses: import_transcript
SELECT * FROM import_transcript
