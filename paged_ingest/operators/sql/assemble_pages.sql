SELECT request_id, run_id, chunk_id, req_offset, n_items, page_no::BIGINT AS page_no, terminal, kept,
       first_pos::BIGINT AS first_pos, gap
FROM (@assembled_pages@) a
