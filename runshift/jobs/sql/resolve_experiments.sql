SELECT * EXCLUDE target_location FROM migrated
