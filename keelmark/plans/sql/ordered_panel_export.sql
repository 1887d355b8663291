SELECT row_number() OVER (ORDER BY route, trade_date) AS row_no, * FROM netback_panel
