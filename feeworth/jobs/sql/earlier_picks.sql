-- uses: earlier_fetches as nav_payloads, study_picks
SELECT * FROM study_picks
