-- All pairs of nearly equal names and places.
-- uses: name_spellings AS compared, near_copies
SELECT * FROM near_copies
