SELECT chunk_id, name, path FROM (@named_chunks@) n
