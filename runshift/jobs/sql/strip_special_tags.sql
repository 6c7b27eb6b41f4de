SELECT * FROM kept_tags
