SELECT CAST(page AS BIGINT) AS page,
  CASE WHEN page = 1 THEN 'https://decisions.court.example/direktori/index.html'
       ELSE 'https://decisions.court.example/direktori/index/page/' || CAST(page AS VARCHAR) || '.html' END AS url
FROM (SELECT page, max(strlen(html)) AS largest FROM listing_pages GROUP BY page)
WHERE largest <= 200000
