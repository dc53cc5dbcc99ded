SELECT * FROM {{channel_kpis_minutely}}
