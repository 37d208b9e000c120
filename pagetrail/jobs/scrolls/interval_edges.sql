SELECT * EXCLUDE (feed) FROM section_edges WHERE feed = 'all'
