-- Lines of text files, as stored.
SELECT file, line_no, value FROM text_lines
