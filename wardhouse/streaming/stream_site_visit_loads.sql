SELECT * FROM ${load_site_visits}
