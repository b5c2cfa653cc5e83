WITH split AS (
    SELECT page_id,
        regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)([^#]*)', ['h', 'p', 'q']) AS parts
    FROM pages
), urls AS (
    SELECT page_id,
        translate(parts.h, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        parts.p AS path,
        lower(host || path || parts.q) AS target
    FROM split
), sites (action, site, prefix) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'),
        ('allow', 'www.example.com', '/en/'), ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), patterns (pattern, regex) AS (
    VALUES ('||adult-', '^([^/?]*\.)?adult-'), ('^porn^', '[^\w.%-]porn([^\w.%-]|$)'),
        ('.xxx/', '\.xxx/'), ('||casino-', '^([^/?]*\.)?casino-'), ('-casino.', '-casino\.'),
        ('-bets.', '-bets\.'), ('-pills.', '-pills\.'), ('||spam-', '^([^/?]*\.)?spam-'),
        ('||ads.', '^([^/?]*\.)?ads\.'), ('||ads-', '^([^/?]*\.)?ads-'),
        ('/adserver/', '/adserver/'), ('/wp-login.php', '/wp-login\.php'),
        ('/cart/*^add=', '/cart/.*[^\w.%-]add='), ('.exe|', '\.exe$')
), judged AS (
    SELECT page_id, host, path,
        (SELECT arg_max({'rule': site || prefix, 'action': action}, length(site || prefix))
         FROM sites
         WHERE ends_with('.' || host, '.' || site) AND starts_with(path, prefix)) AS best,
        (SELECT arg_max(pattern, (length(pattern), pattern))
         FROM patterns WHERE regexp_matches(target, regex, 's')) AS unwanted
    FROM urls
)
SELECT page_id, host, path, best.rule AS rule,
    coalesce(best.action, if(unwanted IS NULL, 'allow', 'block')) AS verdict,
    if(best IS NULL, unwanted, NULL) AS pattern
FROM judged
