-- The labels that each keyword rule assigns; rule 0 applies when none matches.
SELECT * FROM (
    VALUES
        (0, 'Execution, Delivery & Process Management', 'Low'),
        (1, 'Internal Fraud', 'High'),
        (2, 'Internal Fraud', 'Medium'),
        (3, 'External Fraud', 'High'),
        (4, 'Employment Practices & Workplace Safety', 'Medium'),
        (5, 'Clients, Products & Business Practices', 'Medium'),
        (6, 'Damage to Physical Assets', 'High'),
        (7, 'Business Disruption & System Failures', 'High'),
        (8, 'Execution, Delivery & Process Management', 'Medium')
) AS _(rule_no, risk_category, severity)
