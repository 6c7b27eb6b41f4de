SELECT delivery_id, reason, body FROM checked_documents WHERE reason IS NOT NULL
