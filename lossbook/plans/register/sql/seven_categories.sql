SELECT unnest([
    'Internal Fraud',
    'External Fraud',
    'Employment Practices & Workplace Safety',
    'Clients, Products & Business Practices',
    'Damage to Physical Assets',
    'Business Disruption & System Failures',
    'Execution, Delivery & Process Management'
]) AS category
