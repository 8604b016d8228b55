SELECT * FROM @after_landing(stacked_reports)
