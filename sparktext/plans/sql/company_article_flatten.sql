-- One row per article with its company.
SELECT company, a.id, a.heading, a.published, a.text
FROM (SELECT company, unnest(articles) AS a FROM company_articles)
