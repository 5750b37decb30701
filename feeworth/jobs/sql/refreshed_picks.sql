-- uses: downloaded_listings as listings, study_picks
SELECT * FROM study_picks
