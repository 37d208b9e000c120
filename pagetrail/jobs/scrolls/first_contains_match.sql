SELECT layout_id, section_ord, section_id, link_ord, href FROM linked
