-- uses: venue_dislocation
SELECT * FROM venue_dislocation
