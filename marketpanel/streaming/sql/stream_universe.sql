-- Each list's members on its newest page that has any.
-- uses: current_members
SELECT * FROM current_members
