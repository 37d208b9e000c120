SELECT visitor_id, dark, sun FROM restored
