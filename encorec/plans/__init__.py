"""End-to-end jobs. Each job function takes (spark, base_dir), where base_dir is the folder
holding the input tables, and returns its result DataFrame."""
