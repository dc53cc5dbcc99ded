SELECT * FROM {{inputs/ranked_archive}} WHERE is_current
