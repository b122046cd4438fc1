-- Source header of each plant channel.
WITH
cols AS (
    SELECT column_name, ordinal_position FROM information_schema.columns WHERE table_name = 'monitoring_wide'
),
needles(alias, pos, needle) AS (VALUES
    ('irradiation_wm2', 1, 'irradiation'), ('altitude_deg', 2, 'altitude'), ('temp_ambient_c', 3, 'ambient'),
    ('temp_module_c', 4, 'temperature'), ('temp_module_c', 4, 'module'), ('dv_pct', 5, 'dv_pct'),
    ('evu_pct', 6, 'evu_pct'), ('plant_pac_kw', 7, 'janitza'), ('plant_pac_kw', 7, 'p_ac'), ('cosphi', 8, 'cosphi'),
    ('grid_i_ac_a', 9, 'janitza'), ('grid_i_ac_a', 9, 'i_ac'), ('grid_s_kva', 10, 's_ac')),
aliases AS (SELECT alias, pos, count(*) AS k FROM needles GROUP BY alias, pos),
hits AS (
    SELECT n.alias, c.column_name, c.ordinal_position FROM needles n JOIN cols c ON contains(lower(c.column_name), n.needle)
    GROUP BY n.alias, c.column_name, c.ordinal_position
    HAVING count(*) = (SELECT k FROM aliases a WHERE a.alias = n.alias)
)
SELECT a.alias, arg_min(h.column_name, h.ordinal_position) AS source_column, CAST(count(h.column_name) AS INTEGER) AS n_matches
FROM aliases a LEFT JOIN hits h USING (alias) GROUP BY a.alias, a.pos ORDER BY a.pos
