SELECT * FROM level_changes
