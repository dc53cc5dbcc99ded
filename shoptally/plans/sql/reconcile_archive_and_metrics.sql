SELECT * FROM {{inputs/archive_beside_metrics}} WHERE finding IS NOT NULL
