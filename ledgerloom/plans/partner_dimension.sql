-- Partner hierarchy members: group, then partner.
SELECT c_bpartner_id, c_bp_group_id, group_name AS group_label, group_value AS group_order,
       name || '_' || value AS partner_label, value AS partner_order, name || '_' || value AS label
FROM c_bpartner
