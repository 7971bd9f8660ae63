-- Entries whose provider contains 'labs' (ASCII letters folded).
SELECT id, provider_organization FROM agents
WHERE translate(provider_organization, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%labs%'
