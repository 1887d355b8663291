SELECT * FROM netback_panel
