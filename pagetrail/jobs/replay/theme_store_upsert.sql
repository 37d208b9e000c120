SELECT visitor_id, key, value FROM final_store
