SELECT ident AS selected_ident, ident AS related_ident FROM region_list
UNION
SELECT selected_ident, other_ident FROM region_transition_log
