-- uses: reported_postings
SELECT DISTINCT * FROM reported_postings
