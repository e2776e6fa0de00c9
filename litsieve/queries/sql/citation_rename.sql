SELECT record_id, pmid, pmc, title, medline_ta, pubdate, authors AS author, affiliations AS affiliation,
    publication_types, mesh_terms, keywords, chemical_list, abstract, country, other_id, doi, nlm_unique_id
FROM parsed_citations
