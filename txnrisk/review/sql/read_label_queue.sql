SELECT * FROM {{queue_lines}}
