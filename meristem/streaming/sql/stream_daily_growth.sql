SELECT * FROM mart_daily_growth SEMI JOIN calendar_observed USING (date)
