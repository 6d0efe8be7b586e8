-- Distinct chunks with their job and merged parameters.
SELECT c.chunk_id, c.job_id, c.chunk_index, c.created_at, j.api_name, j.fields, j.file_format, j.output_dir,
       j.skip_existing, j.page_size,
       list_concat(
         list_transform(list_filter(coalesce(j.base_params, []), lambda b: NOT list_contains(list_transform(coalesce(c.params, []), lambda p: p.key), b.key)),
                        lambda b: {'key': b.key, 'value': b.value, 'source': 'base'}),
         list_transform(coalesce(c.params, []), lambda p: {'key': p.key, 'value': p.value, 'source': 'chunk'})) AS merged
FROM (SELECT DISTINCT ON (chunk_id) * FROM chunks) c JOIN jobs j USING (job_id)
