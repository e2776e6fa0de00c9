SELECT record_id, parsed_citations.pmid AS pmid_text, deliveries.pmid
FROM parsed_citations JOIN deliveries USING (record_id)
